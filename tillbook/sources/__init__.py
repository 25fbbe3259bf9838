"""Inputs: folder and catalog databases, JDBC, delimited files, landing-folder uploads."""
