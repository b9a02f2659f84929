"""Generic DataFrame operators (DataFrame -> DataFrame or Column -> Column)."""
