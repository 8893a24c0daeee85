"""Generic DataFrame operators with no order or payment logic.

All operators remain exact and parallel under heavy key skew.
"""
