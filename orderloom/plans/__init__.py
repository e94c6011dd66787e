"""Transform the shop's key/value tables into orders, order lines, feeds and typed fact tables."""
