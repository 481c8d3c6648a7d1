FROM staging
