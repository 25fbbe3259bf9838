"""Outputs: table versions, text, CSV and workbook exports, live databases."""
