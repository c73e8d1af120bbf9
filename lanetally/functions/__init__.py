"""Column expressions for wall-clock time, labels and anomaly reasons. All run in the JVM, without Python UDFs."""
