"""The data model: a typed staging layer, and a star schema of weather facts with city and time dimensions."""
