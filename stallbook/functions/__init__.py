"""Column expressions: parsing, money, dates, order status and probability distributions."""
