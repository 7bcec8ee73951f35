"""Word counts over text feeds and documents."""
