"""Statistical and predictive models trained on the stored sales."""
