{normalized}
