"""Price prediction network: numerical routines, plus training, scoring and persistence on Spark."""
