"""Text preprocessing operators for LLM training data. No other package imports this one.

Unless documented otherwise, operators preserve all input rows and columns, and an output column
overwrites any input column of the same name. Null text is treated as an empty string, long text
is never truncated, and an empty input produces an empty result.
"""
