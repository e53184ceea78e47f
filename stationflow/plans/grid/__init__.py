"""The 15-minute grid: states, features, labels, cohort selection and reports."""
