"""Churn classifiers: Spark ML estimators configured explicitly, and distributed estimators
for the models Spark lacks (discriminant analysis, naive Bayes with exact smoothing,
nearest neighbours, kernel approximation, boosting variants and randomised trees)."""
