"""Lint and score stored, LLM-generated mapping conversions.

The generated code is only inspected as text. This package never executes it or calls a model.
"""
