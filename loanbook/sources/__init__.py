"""Typed readers for the portfolio tables and writers for the results."""
