"""DataFrame -> DataFrame operators over payment records and the star tables."""
