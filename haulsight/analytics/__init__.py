"""Incident analytics: reports on risk factors, conditions, drivers, vehicles and costs."""
