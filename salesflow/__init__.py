"""Weekly sales loading, summary snapshots, publishing and reporting on Apache Spark."""
