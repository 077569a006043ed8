"""The markets, their regulators and their currencies."""

from typing import NamedTuple


class Country(NamedTuple):
    name: str
    regulator: str
    currency_local: str


COUNTRIES = {
    "AR": Country("Argentina", "SSN", "ARS"),
    "CL": Country("Chile", "CMF", "CLP"),
    "CO": Country("Colombia", "SFC", "COP"),
    "EC": Country("Ecuador", "SCVS", "USD"),
    "MX": Country("Mexico", "CNSF", "MXN"),
    "PE": Country("Peru", "SBS", "PEN"),
}
NAMES = {code: country.name for code, country in COUNTRIES.items()}
REGULATORS = {code: country.regulator for code, country in COUNTRIES.items()}
CURRENCIES = {code: country.currency_local for code, country in COUNTRIES.items()}

# Country name aliases used by the data provider, in matching order.
PROVIDER_ALIASES = {
    "ARGENTINA": "AR",
    "CHILE": "CL",
    "COLOMBIA SUPER": "CO",
    "COLOMBIA": "CO",
    "ECUADOR": "EC",
    "PERU": "PE",
}

# Multipliers from reported amounts to currency units. The regulator ledger stores amounts as filed, unscaled.
REPORTING_SCALE = {"AR": 1, "CL": 1_000, "CO": 1, "MX": 1, "PE": 1_000}

# Year-end exchange rates, in Mexican pesos per US dollar.
MXN_PER_USD = {
    2015: 17.21,
    2016: 20.73,
    2017: 19.66,
    2018: 19.65,
    2019: 18.93,
    2020: 19.91,
    2021: 20.56,
    2022: 19.35,
    2023: 17.15,
    2024: 20.37,
    2025: 20.45,
}

# Labels of market-total rows, which sources list as if they were companies.
MARKET_TOTAL_NAMES = ("TOTAL DE MERCADO", "TOTALES", "TOTAL MERCADO", "MERCADO TOTAL")
