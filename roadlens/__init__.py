"""roadlens: road-safety analytics as Spark jobs (see the README and ``roadlens.jobs``)."""
