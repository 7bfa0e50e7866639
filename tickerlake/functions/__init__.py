"""Column expressions shared by the operators (all JVM-side except the encoders)."""
