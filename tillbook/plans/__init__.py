"""Jobs: each reads the shop tables of a folder and returns (and often writes) a result."""
