"""DataFrame -> DataFrame building blocks for the loads and audits."""
