"""Column expressions used inside the operators: coercion, label tokens and
decision rules on score arrays. All of them stay JVM-side."""
