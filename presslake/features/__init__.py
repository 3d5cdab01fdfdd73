"""Text feature extraction. Each transformer reads the `content` column and adds its own feature columns."""
