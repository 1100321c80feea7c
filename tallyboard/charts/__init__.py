"""PNG charts. Chart data is computed in Spark; images are rendered and written on the executors."""
