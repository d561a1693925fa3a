"""Operators that turn a raw document collection into training data.

Each module holds one operator with its own general interface, and the ready
query over a folder of tables that applies it.  Nothing else in the library
imports this subpackage.
"""
