"""Model training on MLlib: feature encoding, three model families, selection and persistence."""
