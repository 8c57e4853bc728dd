"""DataFrame-to-DataFrame operators over alerts, documents and flat events."""
