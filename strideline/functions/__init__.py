"""Column-level helpers: JSON validation and typed extraction, number coercion, time parsing.

Everything here returns built-in Spark expressions, so callers stay inside
whole-stage code generation; nothing runs row by row in Python.
"""
