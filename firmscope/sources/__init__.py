"""Input readers with explicit schemas, and fault-tolerant output writers."""
