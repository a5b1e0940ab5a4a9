"""Sinks: result tables, hourly text folders, message topics and JDBC tables."""
