"""Late data capture, auditing and correction, and watermark delay tuning."""
