"""Job run monitoring: recording job events, aggregating them into audit records, and building dashboards."""
