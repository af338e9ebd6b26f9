"""DataFrame transformations that report on feeds, stored events and operational logs."""
