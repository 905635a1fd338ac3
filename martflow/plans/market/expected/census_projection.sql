SELECT * FROM (
    SELECT lls2020_prov, lls2020_kabkot, lls2020_kec, lls2020_desa, COLUMNS('^first_'), "WKT" FROM demografi
) readable (
    "Provinsi", "Kab/Kota", "Kecamatan", "Desa/Kelurahan", "Jumlah_Penduduk",
    "Jumlah_Usia_15-19_tahun", "Jumlah_Usia_20-24_tahun", "Jumlah_Usia_25-29_tahun",
    "Jumlah_Usia_30-34_tahun", "Jumlah_Usia_35-39_tahun", "Jumlah_Usia_40-44_tahun",
    "Jumlah_Pelajar&Mahasiswa", "Jumlah_Pekerja_ASN", "Jumlah_Pekerja_Pengajar", "Jumlah_Pekerja_Wiraswasta",
    "Jumlah_Pekerja_Nakes", "Jumlah_Pensiunan", "Jumlah_Pekerjaan_Lainnya",
    "Pendapatan_Rata_Rata", "Pengeluaran_Rata_Rata",
    "Jumlah_SES_A", "Jumlah_SES_A1", "Jumlah_SES_A2", "Jumlah_SES_B", "WKT"
)
