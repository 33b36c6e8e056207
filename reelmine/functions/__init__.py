"""Column expressions and small helper functions shared by the operators."""
