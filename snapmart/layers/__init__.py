"""Steps that write a layer to a draft release, validate the output, and report on it.

A step that fails validation raises an error, which discards the whole draft.
"""
