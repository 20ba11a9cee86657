"""Warehouse loads and the questions answered from them."""
