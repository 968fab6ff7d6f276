"""Writers: partitioned lake layers, versioned summary publication, JDBC tables."""
