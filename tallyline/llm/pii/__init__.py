"""PII detection in text: email addresses, IP addresses, card numbers and phone numbers."""
