"""Order, category, seller and customer analytics that extend the business reports."""
