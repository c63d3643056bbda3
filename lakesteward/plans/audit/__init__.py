"""Audit log analytics: user activity, table usage and alerting."""
