"""Expense claim reports: spending, members, suppliers and anomaly screening."""
