"""Domain-independent distributed operators.

No operator requires a group to fit in a single task or broadcasts a table without measuring it.
"""
