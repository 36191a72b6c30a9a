"""Row-level business rules as native column expressions, evaluated in the JVM."""
