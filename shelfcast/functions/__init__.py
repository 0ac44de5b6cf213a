"""Column expressions shared by the operators: dates, masks, rounding, joins."""
