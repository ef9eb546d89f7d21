"""Scalar expression builders. They take and return Spark SQL strings, evaluated in the JVM."""
