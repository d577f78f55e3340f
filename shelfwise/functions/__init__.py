"""Column-expression helpers shared by the operators (JVM-side, inside whole-stage codegen)."""
