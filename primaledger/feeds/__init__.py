"""Parsers that convert raw cells or records into typed rows, with one module per filing source.

Cell-table parsers have three parts: ``*_layouts`` detects the layout of each readable sheet, the parser itself
takes the cells and those layouts, and ``*_rejects`` reports skipped input as ``file_path, reason, detail``.
Whole-workbook parsers (``*_intake``) return rows and rejects in one DataFrame. ``landing`` exposes all of them
through the same interface as a folder of tables.
"""
