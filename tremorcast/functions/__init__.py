"""Column expressions that run entirely in the JVM and never fail on invalid input."""
