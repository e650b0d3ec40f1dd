"""Column expressions shared by the models. All of them are Spark built-ins and run in the JVM."""
