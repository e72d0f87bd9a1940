"""Reusable DataFrame operators that stay correct and balanced when one key is very hot."""
