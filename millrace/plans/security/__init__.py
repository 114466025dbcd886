"""Login audits and anomaly detection."""
