"""Soccer analytics over nested match events: shot reports and an expected-goals model."""
