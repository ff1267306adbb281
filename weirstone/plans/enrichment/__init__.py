"""Image, audio and text enrichment: OCR, translation, speech processing and language detection."""
