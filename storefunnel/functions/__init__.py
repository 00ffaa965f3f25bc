"""Column expressions for the funnel: category levels, price bands, rates and errors."""
