"""Canonical line-of-business categories and the mappings from each source's labels."""

GENERAL = "P&C"
LIFE = "Life"
HEALTH = "A&H"
PENSION = "Pension"
PORTFOLIO = "Total Portfolio"

SPANISH_NAMES = {
    GENERAL: "Ramos Generales",
    LIFE: "Vida",
    HEALTH: "Accidentes y Enfermedades",
    PENSION: "Pensiones",
    PORTFOLIO: "Total",
}

# The data provider's upper-cased line labels. Unmapped labels default to general insurance.
PROVIDER_LINES = {
    "SUMA TODOS": PORTFOLIO,
    "VIDA INDIVIDUAL": LIFE,
    "VIDA GRUPO": LIFE,
    "OTROS VIDA": LIFE,
    "PENSIONES": PENSION,
    "ACCIDENTES PERSONALES": HEALTH,
    "SALUD": HEALTH,
}
FULL_INCOME_LINES = {**PROVIDER_LINES, "TOTAL": PORTFOLIO, "TOTALES": PORTFOLIO}

# Name prefixes of Argentine lines of business. Unmatched lines default to general insurance.
ARGENTINE_PREFIXES = {
    "Vida": LIFE,
    "Retiro": LIFE,
    "Rtas. Prev.": LIFE,
    "Acc. Personales": HEALTH,
    "Salud": HEALTH,
}

# First- and second-level headings of the Peruvian premium bulletin.
PERUVIAN_SECTIONS = {
    "RAMOS GENERALES": GENERAL,
    "RAMOS DE ACCIDENTES Y ENFERMEDADES": HEALTH,
    "RAMOS DE VIDA": LIFE,
}
PERUVIAN_SUBSECTIONS = {
    "Seguros de Vida": "Life Insurance",
    "Seguros del Sistema Privado de Pensiones": "Private Pension Insurance",
}

# Line-of-business columns of the Colombian form. Order and spelling match the source.
_COLOMBIAN_COLUMNS = {
    GENERAL: """
        automoviles soat cumplimiento responsabilidad_civil_mes incendio_mes terremoto_mes sustraccion_mes
        transporte_mes corriente_debil_mes todo_riesgo_contratista_mes manejo_mes lucro_cesante_mes
        montaje_rotura_maquina_mes aviacion_mes navegacion_y_casco_mes minas_y_petroleos_mes vidrios_mes
        credito_comercial_mes credito_a_exportacion_mes agricola_mes semovientes_mes desempleo_mes hogar_mes
        excequias_mes ope_no_ramos_mes decenal agropecuario_mes cumplimiento_entidades_estatales
        cumplimiento_empresas_servicios_publicos cumplimiento_emp__industriales_y_comerciales_del_estado
        cumplimiento_disposiciones_legales cumplimiento_causiones_judiciales cumplimiento_arrendamiento
        cumplimiento_particulares
    """,
    LIFE: """
        colectivo_vida_mes educativo_mes vida_grupo_mes vida_indivudual_mes prevision_invali_sobrev_mes
        pensiones_ley_100_mes pensiones_voluntarias_mes pension_conmuta_pension_mes
        pat_aut_fdo_pen_volunta_mes rentas_voluntarias_mes beps_mes
    """,
    HEALTH: "accidentes_personales_mes salud_mes enfermedades_alto_costo_mes riesgos_profesionales_mes",
}
COLOMBIAN_LINES = {
    name: category
    for category, names in _COLOMBIAN_COLUMNS.items()
    for name in names.split()
}
