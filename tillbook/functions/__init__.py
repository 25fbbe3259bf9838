"""Column expressions: typed literals, SQL literal rendering, money and time formatting."""
