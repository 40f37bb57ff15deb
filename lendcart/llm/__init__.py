"""Text corpus preprocessing for language-model training.

Every operator takes DataFrames and reads only the specified id and text columns, so other columns
never collide with its internal ones. Ids may be null or duplicated: each input row gets its own
result. Null text is treated as an empty string, and empty input produces empty output.
"""
