"""Retail market potential: where affluent (class-A) residents live, and how many outlets serve them.

The census uses Indonesian terms: provinsi (province), kabupaten/kota (regency), kecamatan (district), desa/kelurahan
(village) and jumlah (count). SES is socio-economic status, and a POI is a point of interest.
"""
