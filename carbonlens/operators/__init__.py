"""Operators over long tables: facts, LAD trends, budgets, indicators, emblems."""
