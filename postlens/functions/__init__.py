"""Column expressions: JVM-side building blocks shared by batch and stream
operators. None of them calls Python, so whole-stage codegen keeps them."""
