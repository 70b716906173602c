"""The assessment model's tables, reports and profiles as compositions of the operators."""
