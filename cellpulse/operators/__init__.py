"""Pure DataFrame -> DataFrame steps of the lake."""
