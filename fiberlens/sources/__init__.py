"""Reading sources: tables, dated snapshots and JDBC."""
