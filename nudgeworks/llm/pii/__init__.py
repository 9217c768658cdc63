"""PII detection and redaction using regex patterns and a skip-chain conditional random field (CRF)."""
