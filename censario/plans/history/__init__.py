"""Change history of published figures, municipality codes and boundaries."""
